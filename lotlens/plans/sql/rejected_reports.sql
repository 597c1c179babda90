-- uses: document_texts, report_bids
SELECT path FROM document_texts WHERE broken UNION SELECT path FROM report_bids WHERE unreadable
