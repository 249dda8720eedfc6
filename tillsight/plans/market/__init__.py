"""Market segmentation jobs over commercial real-estate records."""
