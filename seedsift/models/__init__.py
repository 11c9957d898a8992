"""The five classifiers. A learner holds hyperparameters, and its ``fit`` returns a model."""
