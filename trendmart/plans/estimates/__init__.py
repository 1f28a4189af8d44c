"""Approximate queries over bounded-size sketches, with documented error bounds."""
