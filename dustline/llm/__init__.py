"""Jobs that prepare text for training language models: extraction, filtering, de-duplication, tokens, archives."""
