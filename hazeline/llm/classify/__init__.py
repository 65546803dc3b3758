"""Language and quality classifiers trained on labelled documents."""
