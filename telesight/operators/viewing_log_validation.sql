-- Records per daily file and first failing check (or clean).
SELECT source_file,
       CASE WHEN _source IS NULL THEN 'unparsed'
            WHEN try_strptime(regexp_extract(source_file, '^([0-9]{8})\.json$', 1), '%Y%m%d') IS NULL THEN 'bad_file'
            WHEN _source.Contract IS NULL THEN 'null_contract'
            WHEN _source.AppName IS NULL OR _source.AppName NOT IN (
                 'CHANNEL', 'DSHD', 'KPLUS', 'KPlus', 'APP', 'VOD', 'FIMS_RES', 'BHD_RES', 'VOD_RES',
                 'FIMS', 'BHD', 'DANET', 'RELAX', 'CHILD', 'SPORT') THEN 'unknown_app'
            WHEN _source.TotalDuration IS NULL THEN 'null_duration'
            WHEN _source.TotalDuration < 0 THEN 'negative_duration'
            ELSE 'clean' END AS reason,
       COUNT(*) AS records
FROM viewing_log
GROUP BY ALL
