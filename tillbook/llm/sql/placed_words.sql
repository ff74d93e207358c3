-- Every word of every document, with its place from 1.
SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
FROM {{document_words}}
