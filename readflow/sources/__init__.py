"""Readers and writers for tables, text files, FASTQ, FASTA, SAM and the stored reference index."""
