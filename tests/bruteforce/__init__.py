"""Brute-force Python reference implementations of each query. They share no code with the library."""
