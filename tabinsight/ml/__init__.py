"""Feature preparation, training and tuning on MLlib.

Model input is a ``features`` array of doubles and a ``label``. Every fitted binary classifier is a
``PipelineModel`` that adds a ``score`` (a probability, or a margin) and a 0/1 ``prediction``.
"""
