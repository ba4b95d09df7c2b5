"""The analyses: lazy functions from input DataFrames to result DataFrames.

``ratings`` covers movie ratings, ``text`` the labelled hotel reviews, ``commerce`` the web
shop, ``approx`` sketches and samples, and ``models`` the learned predictors. Each function
only builds a plan; the caller chooses the action.
"""
