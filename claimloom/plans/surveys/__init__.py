"""Field surveys: current answers, sections, export sheets and reported patient counts."""
