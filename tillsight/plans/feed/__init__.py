"""Point-of-sale feed jobs: cleaning, quarantine and merging into the line table."""
