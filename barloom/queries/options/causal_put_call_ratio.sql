-- Put/call ratios from the bars that had closed by each hour.
-- uses: contract_attributes
SELECT underlying, date, full_hour::INT AS hour,
    sum(v) FILTER (option_type = 'call') AS call_volume_H, sum(v) FILTER (option_type = 'put') AS put_volume_H,
    call_volume_H + put_volume_H AS total_volume_H, put_volume_H / call_volume_H AS PCR_H,
    call_volume_H AS call_volume_D, put_volume_H AS put_volume_D, total_volume_H AS total_volume_D, PCR_H AS PCR_D,
    PCR_H - PCR_D AS PCR_HD_diff
FROM (SELECT *, unnest(range(hour + 1, 16)) AS full_hour FROM contract_attributes WHERE active AND hour >= 9)
GROUP BY underlying, date, full_hour
