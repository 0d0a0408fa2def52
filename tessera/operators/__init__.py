"""DataFrame-to-DataFrame operators: anagrams, graphs, PageRank, matrices and sparse learning."""
