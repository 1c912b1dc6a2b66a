SELECT source_month, hvfhs_license_num, count(*) AS trip_count,
       sum(base_passenger_fare) AS fare_sum,
       sum(if(isfinite(tips), tips, 0)) AS tip_sum,
       sum(if(isfinite(driver_pay), driver_pay, 0)) AS pay_sum,
       sum(if(isfinite(tolls), tolls, 0)) + sum(if(isfinite(sales_tax), sales_tax, 0))
           + sum(if(isfinite(congestion_surcharge), congestion_surcharge, 0))
           + sum(if(isfinite(airport_fee), airport_fee, 0)) AS extras_sum,
       fare_sum + tip_sum + extras_sum AS rider_total,
       pay_sum / fare_sum AS pay_ratio,
       count(*) FILTER (isfinite(tips) AND tips > 0) AS tipped_count
FROM priced
GROUP BY source_month, hvfhs_license_num
