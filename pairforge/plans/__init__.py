"""The jobs: summarize (corpus to pairs), train (pairs to training data) and infer."""
