"""Training, validation and scoring of the on-time classifiers with MLlib."""
