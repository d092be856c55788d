"""Star rating prediction from metadata: features, classifiers, evaluation and explanations."""
