"""Jobs that prepare text, web, chat and embedding tables for training language models."""
