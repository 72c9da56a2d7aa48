if(
    NOT list_contains(['ES', 'DE', 'FR', 'IT', 'AT', 'NL', 'BE', 'PT', 'GB', 'US'], shipping_country_code),
    'XX',
    shipping_country_code
)
