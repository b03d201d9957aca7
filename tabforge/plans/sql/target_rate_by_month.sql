SELECT last_contact_month,
       list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], last_contact_month) AS month_order,
       count(*) AS n, sum(accepted_offer) AS n_accepted, sum(accepted_offer) / count(*) AS rate
FROM campaign_history GROUP BY last_contact_month
