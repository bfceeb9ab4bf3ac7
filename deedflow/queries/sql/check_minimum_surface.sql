SELECT idg, libelle, surface FROM published_classes WHERE surface < 1
