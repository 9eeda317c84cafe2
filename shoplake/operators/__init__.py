"""Reusable DataFrame operators: latest row per key, drop rules, sized broadcast joins,
metric views and output conforming."""
