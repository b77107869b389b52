"""Local models trained on an external model's stored responses, to avoid paid calls for new posts.

Each has a ``train_`` function that saves a model to a new folder, and a function that loads it for inference.
The named jobs train on 80% of the labelled data and predict for all rows.
"""
