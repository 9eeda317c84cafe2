"""Feed definitions, bronze typing, batch table reads and landing-file export."""
