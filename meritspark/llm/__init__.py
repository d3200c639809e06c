"""Preparing text corpora for language-model training: cleaning, near and exact
de-duplication, decontamination, scoring, mixing, sharding and storage audits."""
