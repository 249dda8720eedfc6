"""Customer segmentation jobs: RFM metrics, scores, segments and segment reports."""
