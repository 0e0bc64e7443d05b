"""DataFrame operators: quote repair, dense numbering, field splitting, profiles, cleaning, components."""
