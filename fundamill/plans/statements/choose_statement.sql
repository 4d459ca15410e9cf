SELECT *, if(consolidated_verdict = 'doubtful', standalone_verdict, consolidated_verdict)
    AS outcome,
    CASE WHEN consolidated_verdict = 'accepted' THEN 'consolidated'
        WHEN outcome = 'accepted' THEN 'standalone' END AS chosen
FROM (
    SELECT stock_id,
        coalesce(max(verdict) FILTER (variant = 'consolidated'), 'no_response')
            AS consolidated_verdict,
        coalesce(max(verdict) FILTER (variant = 'standalone'), 'no_response') AS standalone_verdict
    FROM ({{ page_verdicts }})
    GROUP BY stock_id)
