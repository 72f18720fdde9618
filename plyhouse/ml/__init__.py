"""Game outcome prediction: model inputs, distributed training, scoring, evaluation and run tracking."""
