"""Reports on chatbot conversations and self-reported user data."""
