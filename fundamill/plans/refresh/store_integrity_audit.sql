SELECT stock_id, 'orphan_page' AS problem FROM page_archive ANTI JOIN stock_base USING (stock_id)
UNION SELECT stock_id, 'orphan_facts' FROM yearly_financials ANTI JOIN stock_base USING (stock_id)
UNION SELECT stock_id, 'page_without_facts'
    FROM page_archive ANTI JOIN yearly_financials USING (stock_id)
UNION SELECT stock_id, 'facts_without_page'
    FROM yearly_financials ANTI JOIN page_archive USING (stock_id)
UNION SELECT stock_id, 'undated_page' FROM page_archive WHERE modifiedon IS NULL
UNION SELECT stock_id, 'empty_page' FROM page_archive WHERE coalesce(html, '') = ''
UNION SELECT stock_id, 'blank_sector' FROM stock_base WHERE trim(sector, {{ white_space }}) = ''
UNION SELECT stock_id, 'padded_sector'
    FROM stock_base WHERE trim(sector, {{ white_space }}) NOT IN ('', sector)
