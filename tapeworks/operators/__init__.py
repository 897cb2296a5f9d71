"""Side-effect-free DataFrame transformations from feed frames to table rows."""
