-- Service codes outside the category vocabulary (null included), over parsed records.
SELECT _source.AppName AS app_name, COUNT(*) AS records, COUNT(DISTINCT _source.Contract) AS contracts,
       CAST(SUM(_source.TotalDuration) AS BIGINT) AS total_duration
FROM viewing_log
WHERE _source IS NOT NULL
  AND (_source.AppName IS NULL OR _source.AppName NOT IN (
        'CHANNEL', 'DSHD', 'KPLUS', 'KPlus', 'APP', 'VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES',
        'FIMS', 'BHD', 'DANET', 'RELAX', 'CHILD', 'SPORT'))
GROUP BY _source.AppName
