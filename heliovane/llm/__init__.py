"""Text corpus preprocessing for language-model training.

Documents have `doc_id` and `text` columns; web pages have `page_id`, `url` and `html`. Every operator processes
the full text, treats null text as empty, and reads only the columns it names. Filters preserve all input columns.
Nothing else in heliovane imports this package.
"""
