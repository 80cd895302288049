"""Models trained on the tables. Each has a training step and a scoring step."""
