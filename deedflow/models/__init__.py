"""Models for prices, property types, commune market segments and monthly sales volume.

Predictive models are trained on earlier sales, evaluated on later ones and compared with a naive baseline.
"""
