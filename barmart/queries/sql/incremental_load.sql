SELECT ticker, date, if(isnan(open), NULL, open) AS open, if(isnan(high), NULL, high) AS high,
       if(isnan(low), NULL, low) AS low, if(isnan(close), NULL, close) AS close, volume, ingested_at
FROM nightly_decisions
WHERE admitted
