"""Operations on training text for language models: filtering, deduplication, packing and archives."""
