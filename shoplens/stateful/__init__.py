"""Stateful transformations of watermarked streams, built on Spark's keyed state and timers."""
