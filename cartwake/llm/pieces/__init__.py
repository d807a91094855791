"""SentencePiece BPE encoding and decoding, with seeded BPE-dropout."""
