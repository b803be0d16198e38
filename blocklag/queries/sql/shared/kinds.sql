['pubkeyhash', 'multisig', 'nulldata', 'scripthash', 'pubkey', 'bulletin', 'nonstandard']
