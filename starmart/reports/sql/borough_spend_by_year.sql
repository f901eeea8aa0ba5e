SELECT agency_id,
       upper(nullif(regexp_replace(work_location_borough, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '')) AS borough,
       sum(if(fiscal_year = 2015, paid, 0)) AS pay_2015, sum(if(fiscal_year = 2016, paid, 0)) AS pay_2016,
       sum(if(fiscal_year = 2017, paid, 0)) AS pay_2017, sum(if(fiscal_year = 2018, paid, 0)) AS pay_2018,
       sum(if(fiscal_year = 2019, paid, 0)) AS pay_2019, sum(if(fiscal_year = 2020, paid, 0)) AS pay_2020,
       sum(if(fiscal_year = 2021, paid, 0)) AS pay_2021, sum(if(fiscal_year = 2022, paid, 0)) AS pay_2022,
       sum(if(fiscal_year = 2023, paid, 0)) AS pay_2023, sum(if(fiscal_year = 2024, paid, 0)) AS pay_2024,
       sum(if(fiscal_year BETWEEN 2015 AND 2024, 0, paid)) AS pay_other
FROM pay_records GROUP BY ALL
