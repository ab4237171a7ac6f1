"""Models trained on closing prices. When saving a model, the output directory must not already exist."""
