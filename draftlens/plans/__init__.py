"""The study composed from the operators, and one runner per published table."""
