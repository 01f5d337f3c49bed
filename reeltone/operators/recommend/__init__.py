"""Item-item collaborative filtering, with related models and metrics.

Unless documented otherwise, ``ratings`` holds the latest valid rating per ``user_id`` and
``movie_id``, as returned by :func:`~reeltone.operators.recommend.ratings.current_ratings`.
Functions that make multiple passes expect it to be stored or checkpointed.
"""
