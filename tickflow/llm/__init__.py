"""Training-data preparation: duplicates, licences, toxicity, tokens, packing and web derivatives."""
