-- The label of the transaction code named code.
CASE code
    WHEN 'delivery' THEN 'Delivery'
    WHEN 'pickup' THEN 'Pickup'
    WHEN 'restaurant_reservation' THEN 'Reservations'
    ELSE code
END
