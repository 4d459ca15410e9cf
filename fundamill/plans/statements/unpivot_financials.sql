SELECT * FROM yearly_financials UNPIVOT (value FOR metric IN ({{ metric_names }}))
