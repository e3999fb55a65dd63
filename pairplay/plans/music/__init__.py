"""Play count jobs: catalog and play data cleaning, model training, recommendation and evaluation."""
