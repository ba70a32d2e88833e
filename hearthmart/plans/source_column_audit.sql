SELECT table_name, column_name, rule, CAST(violations AS BIGINT) AS violations FROM (
    SELECT 'app_users' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, count_if(user_id IS NULL) AS violations FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'full_name' AS column_name, 'not_null' AS rule, count_if(full_name IS NULL) AS violations FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'phone' AS column_name, 'not_null' AS rule, count_if(phone IS NULL) AS violations FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'gender' AS column_name, 'not_null' AS rule, count_if(gender IS NULL) AS violations FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'tax_id' AS column_name, 'not_null' AS rule, count_if(tax_id IS NULL) AS violations FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'birth_date' AS column_name, 'not_null' AS rule, count_if(birth_date IS NULL) AS violations FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'email' AS column_name, 'not_null' AS rule, count_if(email IS NULL) AS violations FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'username' AS column_name, 'not_null' AS rule, count_if(username IS NULL) AS violations FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'password' AS column_name, 'not_null' AS rule, count_if(password IS NULL) AS violations FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'description' AS column_name, 'not_null' AS rule, count_if(description IS NULL) AS violations FROM app_users
    UNION ALL
    SELECT 'app_users' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count_if(updated_at IS NULL) AS violations FROM app_users
    UNION ALL
    SELECT 'app_users', 'full_name', 'max_length', count_if(length(full_name) > 45) FROM app_users
    UNION ALL
    SELECT 'app_users', 'phone', 'max_length', count_if(length(phone) > 13) FROM app_users
    UNION ALL
    SELECT 'app_users', 'gender', 'max_length', count_if(length(gender) > 45) FROM app_users
    UNION ALL
    SELECT 'app_users', 'tax_id', 'max_length', count_if(length(tax_id) > 11) FROM app_users
    UNION ALL
    SELECT 'app_users', 'email', 'max_length', count_if(length(email) > 45) FROM app_users
    UNION ALL
    SELECT 'app_users', 'username', 'max_length', count_if(length(username) > 45) FROM app_users
    UNION ALL
    SELECT 'app_users', 'password', 'max_length', count_if(length(password) > 15) FROM app_users
    UNION ALL
    SELECT 'app_users', 'description', 'max_length', count_if(length(description) > 500) FROM app_users
    UNION ALL
    SELECT 'provider_profiles' AS table_name, 'provider_id' AS column_name, 'not_null' AS rule, count_if(provider_id IS NULL) AS violations FROM provider_profiles
    UNION ALL
    SELECT 'provider_profiles' AS table_name, 'hourly_rate' AS column_name, 'not_null' AS rule, count_if(hourly_rate IS NULL) AS violations FROM provider_profiles
    UNION ALL
    SELECT 'provider_profiles' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count_if(updated_at IS NULL) AS violations FROM provider_profiles
    UNION ALL
    SELECT 'provider_profiles', 'wallet_credential', 'max_length', count_if(length(wallet_credential) > 45) FROM provider_profiles
    UNION ALL
    SELECT 'care_types' AS table_name, 'type_id' AS column_name, 'not_null' AS rule, count_if(type_id IS NULL) AS violations FROM care_types
    UNION ALL
    SELECT 'care_types' AS table_name, 'type_name' AS column_name, 'not_null' AS rule, count_if(type_name IS NULL) AS violations FROM care_types
    UNION ALL
    SELECT 'care_types' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count_if(updated_at IS NULL) AS violations FROM care_types
    UNION ALL
    SELECT 'care_types', 'type_name', 'max_length', count_if(length(type_name) > 100) FROM care_types
    UNION ALL
    SELECT 'care_types', 'description', 'max_length', count_if(length(description) > 300) FROM care_types
    UNION ALL
    SELECT 'addresses' AS table_name, 'address_id' AS column_name, 'not_null' AS rule, count_if(address_id IS NULL) AS violations FROM addresses
    UNION ALL
    SELECT 'addresses' AS table_name, 'state' AS column_name, 'not_null' AS rule, count_if(state IS NULL) AS violations FROM addresses
    UNION ALL
    SELECT 'addresses' AS table_name, 'city' AS column_name, 'not_null' AS rule, count_if(city IS NULL) AS violations FROM addresses
    UNION ALL
    SELECT 'addresses' AS table_name, 'street' AS column_name, 'not_null' AS rule, count_if(street IS NULL) AS violations FROM addresses
    UNION ALL
    SELECT 'addresses' AS table_name, 'district' AS column_name, 'not_null' AS rule, count_if(district IS NULL) AS violations FROM addresses
    UNION ALL
    SELECT 'addresses' AS table_name, 'user_id' AS column_name, 'not_null' AS rule, count_if(user_id IS NULL) AS violations FROM addresses
    UNION ALL
    SELECT 'addresses' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count_if(updated_at IS NULL) AS violations FROM addresses
    UNION ALL
    SELECT 'addresses', 'state', 'max_length', count_if(length(state) > 2) FROM addresses
    UNION ALL
    SELECT 'addresses', 'city', 'max_length', count_if(length(city) > 45) FROM addresses
    UNION ALL
    SELECT 'addresses', 'street', 'max_length', count_if(length(street) > 45) FROM addresses
    UNION ALL
    SELECT 'addresses', 'district', 'max_length', count_if(length(district) > 45) FROM addresses
    UNION ALL
    SELECT 'opportunities' AS table_name, 'opportunity_id' AS column_name, 'not_null' AS rule, count_if(opportunity_id IS NULL) AS violations FROM opportunities
    UNION ALL
    SELECT 'opportunities' AS table_name, 'requested_at' AS column_name, 'not_null' AS rule, count_if(requested_at IS NULL) AS violations FROM opportunities
    UNION ALL
    SELECT 'opportunities' AS table_name, 'title' AS column_name, 'not_null' AS rule, count_if(title IS NULL) AS violations FROM opportunities
    UNION ALL
    SELECT 'opportunities' AS table_name, 'type_id' AS column_name, 'not_null' AS rule, count_if(type_id IS NULL) AS violations FROM opportunities
    UNION ALL
    SELECT 'opportunities' AS table_name, 'client_id' AS column_name, 'not_null' AS rule, count_if(client_id IS NULL) AS violations FROM opportunities
    UNION ALL
    SELECT 'opportunities' AS table_name, 'is_public' AS column_name, 'not_null' AS rule, count_if(is_public IS NULL) AS violations FROM opportunities
    UNION ALL
    SELECT 'opportunities' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count_if(updated_at IS NULL) AS violations FROM opportunities
    UNION ALL
    SELECT 'opportunities', 'title', 'max_length', count_if(length(title) > 50) FROM opportunities
    UNION ALL
    SELECT 'opportunities', 'description', 'max_length', count_if(length(description) > 300) FROM opportunities
    UNION ALL
    SELECT 'opportunities', 'status', 'max_length', count_if(length(status) > 45) FROM opportunities
    UNION ALL
    SELECT 'applications' AS table_name, 'application_id' AS column_name, 'not_null' AS rule, count_if(application_id IS NULL) AS violations FROM applications
    UNION ALL
    SELECT 'applications' AS table_name, 'provider_id' AS column_name, 'not_null' AS rule, count_if(provider_id IS NULL) AS violations FROM applications
    UNION ALL
    SELECT 'applications' AS table_name, 'opportunity_id' AS column_name, 'not_null' AS rule, count_if(opportunity_id IS NULL) AS violations FROM applications
    UNION ALL
    SELECT 'applications' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count_if(updated_at IS NULL) AS violations FROM applications
    UNION ALL
    SELECT 'services' AS table_name, 'service_id' AS column_name, 'not_null' AS rule, count_if(service_id IS NULL) AS violations FROM services
    UNION ALL
    SELECT 'services' AS table_name, 'opportunity_id' AS column_name, 'not_null' AS rule, count_if(opportunity_id IS NULL) AS violations FROM services
    UNION ALL
    SELECT 'services' AS table_name, 'client_id' AS column_name, 'not_null' AS rule, count_if(client_id IS NULL) AS violations FROM services
    UNION ALL
    SELECT 'services' AS table_name, 'provider_id' AS column_name, 'not_null' AS rule, count_if(provider_id IS NULL) AS violations FROM services
    UNION ALL
    SELECT 'services' AS table_name, 'status' AS column_name, 'not_null' AS rule, count_if(status IS NULL) AS violations FROM services
    UNION ALL
    SELECT 'services' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count_if(updated_at IS NULL) AS violations FROM services
    UNION ALL
    SELECT 'services', 'status', 'max_length', count_if(length(status) > 45) FROM services
    UNION ALL
    SELECT 'meetings' AS table_name, 'meeting_id' AS column_name, 'not_null' AS rule, count_if(meeting_id IS NULL) AS violations FROM meetings
    UNION ALL
    SELECT 'meetings' AS table_name, 'service_id' AS column_name, 'not_null' AS rule, count_if(service_id IS NULL) AS violations FROM meetings
    UNION ALL
    SELECT 'meetings' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count_if(updated_at IS NULL) AS violations FROM meetings
    UNION ALL
    SELECT 'meetings', 'state', 'max_length', count_if(length(state) > 2) FROM meetings
    UNION ALL
    SELECT 'meetings', 'city', 'max_length', count_if(length(city) > 45) FROM meetings
    UNION ALL
    SELECT 'meetings', 'district', 'max_length', count_if(length(district) > 100) FROM meetings
    UNION ALL
    SELECT 'meetings', 'street', 'max_length', count_if(length(street) > 100) FROM meetings
    UNION ALL
    SELECT 'meetings', 'landmark', 'max_length', count_if(length(landmark) > 100) FROM meetings
    UNION ALL
    SELECT 'payments' AS table_name, 'payment_id' AS column_name, 'not_null' AS rule, count_if(payment_id IS NULL) AS violations FROM payments
    UNION ALL
    SELECT 'payments' AS table_name, 'service_id' AS column_name, 'not_null' AS rule, count_if(service_id IS NULL) AS violations FROM payments
    UNION ALL
    SELECT 'payments' AS table_name, 'paid_at' AS column_name, 'not_null' AS rule, count_if(paid_at IS NULL) AS violations FROM payments
    UNION ALL
    SELECT 'payments' AS table_name, 'updated_at' AS column_name, 'not_null' AS rule, count_if(updated_at IS NULL) AS violations FROM payments
    UNION ALL
    SELECT 'payments', 'method', 'max_length', count_if(length(method) > 50) FROM payments
) WHERE violations > 0
