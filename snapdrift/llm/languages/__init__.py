"""Language identification: detect the languages of a text and the proportion of each."""
