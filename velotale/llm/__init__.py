"""Training-data preparation: operators on document, page, vector and chat tables.

* ``near_duplicates``  -- SimHash fingerprints and groups of near copies.
* ``decontamination``  -- benchmark passages inside training documents.
* ``line_dedup``       -- repeated runs of lines across documents.
* ``repeated_text``    -- long repeated byte strings across documents.
* ``byte_bpe``         -- byte-level BPE encoding and decoding.
* ``language``         -- language of each text and of the spans inside it.
* ``personal_data``    -- e-mail, network, card and phone identifiers, plain or disguised.
* ``page_text``        -- main text of web pages through wrappers learned per host.
* ``vector_search``    -- exact top-k inner products.
* ``tool_calls``       -- tool calls of chats linked to their results.
* ``conversation_repair`` -- chats with missing, repeated or misattributed turns put in order.
* ``ranked_search``    -- best documents for each query text.
* ``text_quality``     -- quality scores by readable rules learned from labels.
* ``queries``          -- complete jobs over a folder of tables.

Every operator takes and returns DataFrames, so they compose with
``DataFrame.transform``.  Nothing else in the library imports this package.
"""
