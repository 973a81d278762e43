"""Models trained on the feeds.

Each can be saved and applied without retraining, except the login anomaly model, which learns online from the logins.
"""
