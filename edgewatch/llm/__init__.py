"""Operators that prepare text for language-model training: language identification, near-duplicate
and repeated-passage removal, benchmark decontamination, licence, secret and URL scans, document
fingerprints, token files and sequence packing."""
