"""Bounded-size sketches that approximate results that are expensive to compute exactly."""
