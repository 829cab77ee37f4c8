"""Texts that operators must survive."""

# Texts made up for the tests: null, empty, blank, repeated, very long, other scripts, special strings.
ODD = [None, "", " ", " \n\t ", "one", "One  two", "one two", "A line.\nA line.\n", "é ü ß 漢字 🙂", "a" * 5000, "=" * 300,
       "For " * 600, "it's <|endoftext|> here's<|startoftext|>", "tab\tand\r\nline \x0b end ", "x y z \x1c q", "one two"]

def texts_of(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect() if r.doc_id is not None]
