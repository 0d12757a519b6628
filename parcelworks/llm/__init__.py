"""Operations on text corpora: cleaning, deduplication, packing, archives, search and tokens."""
