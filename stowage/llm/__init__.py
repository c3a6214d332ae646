"""Operations on text corpora: filtering, deduplication, extraction and packing of training data."""
