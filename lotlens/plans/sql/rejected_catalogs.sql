-- uses: catalog_blocks
SELECT path FROM document_texts WHERE broken UNION SELECT path FROM catalog_blocks WHERE unreadable
