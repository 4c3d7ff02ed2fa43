"""Generic operators on keyed daily series and keyed tables."""
