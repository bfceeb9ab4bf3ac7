SELECT idg, libelle, surface FROM published_classes ANTI JOIN published_mutations USING (idg) WHERE idg IS NOT NULL
