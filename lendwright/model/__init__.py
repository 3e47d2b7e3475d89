"""The probability-of-default model: input encoding, training, experiments, decision cutoffs and explanations."""
