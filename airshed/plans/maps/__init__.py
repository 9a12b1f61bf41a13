"""Jobs that build the datasets for the maps."""
