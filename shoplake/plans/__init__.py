"""Business jobs: silver cleaning, gold tables, metric views, support lookups,
return-policy analytics and the refresh jobs that materialise them."""
