SELECT *,
       trunc(coalesce(sum(interest) OVER (PARTITION BY portfolio_id ORDER BY date), 0))::BIGINT
         AS interest_paid
FROM ${attach_interest}
