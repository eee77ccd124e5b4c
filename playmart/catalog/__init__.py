"""Song catalogue maintenance: unmatched plays, duplicate id resolution and location normalisation."""
