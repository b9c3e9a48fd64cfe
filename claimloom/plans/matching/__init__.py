"""Entity resolution: link records across sources that refer to the same organisation or person."""
