"""Named jobs over a folder of landing tables.

``housing`` and ``shooting`` repair, number, profile and clean each export;
``landing`` checks files and lines as they arrived; ``violations`` and
``incidents`` work per violation, building and incident; ``analysis`` and
``risk`` summarise the cleaned tables; ``batch`` runs the whole batch;
``outputs`` persists results.
"""
