FROM contacts SEMI JOIN $largest_businesses USING (business_id) WHERE business_id IN (SELECT id FROM businesses)
